-- One row per selected tree, one status column per survey event year 2015 to 2024.
-- uses: raw_selected
SELECT siteID, plotID, individualID,
       max(CASE WHEN eventID = 'vst_2015' THEN plantStatus END) AS vst_2015,
       max(CASE WHEN eventID = 'vst_2016' THEN plantStatus END) AS vst_2016,
       max(CASE WHEN eventID = 'vst_2017' THEN plantStatus END) AS vst_2017,
       max(CASE WHEN eventID = 'vst_2018' THEN plantStatus END) AS vst_2018,
       max(CASE WHEN eventID = 'vst_2019' THEN plantStatus END) AS vst_2019,
       max(CASE WHEN eventID = 'vst_2020' THEN plantStatus END) AS vst_2020,
       max(CASE WHEN eventID = 'vst_2021' THEN plantStatus END) AS vst_2021,
       max(CASE WHEN eventID = 'vst_2022' THEN plantStatus END) AS vst_2022,
       max(CASE WHEN eventID = 'vst_2023' THEN plantStatus END) AS vst_2023,
       max(CASE WHEN eventID = 'vst_2024' THEN plantStatus END) AS vst_2024
FROM raw_selected
GROUP BY siteID, plotID, individualID
