-- uses: loaded_trips cleaned_trips
SELECT hvfhs_license_num, trips,
       CAST(ROW_NUMBER() OVER (ORDER BY trips DESC, hvfhs_license_num) - 1 AS DOUBLE)
           AS license_index
FROM (SELECT hvfhs_license_num, COUNT(*) AS trips FROM cleaned_trips GROUP BY 1)
