-- The plot record of lowest row_id fixes area and plot type.
SELECT siteID, plotID, row_id, totalSampledAreaTrees, plotType
FROM (SELECT *, row_number() OVER (PARTITION BY siteID, plotID ORDER BY row_id) AS rn FROM plot_years)
WHERE rn = 1
