-- uses: dim_carriers
SELECT carrier_id, origin_port, destination_port, tpt_day_cnt FROM (
    SELECT *, row_number() OVER (
        PARTITION BY carrier_id
        ORDER BY origin_port ASC NULLS FIRST, destination_port ASC NULLS FIRST, tpt_day_cnt ASC NULLS FIRST
    ) AS rn
    FROM dim_carriers
    WHERE carrier_id IS NOT NULL
) WHERE rn = 1
