-- Exact median of the non-NULL census dates per plot and event; midpoint for even counts.
-- uses: tree_census
SELECT siteID, plotID, eventID,
       make_timestamp(CAST(floor(median(epoch_us(CAST(date AS TIMESTAMP)))) AS BIGINT)) AS median_date,
       count(date) AS n_dates
FROM tree_census
GROUP BY siteID, plotID, eventID
