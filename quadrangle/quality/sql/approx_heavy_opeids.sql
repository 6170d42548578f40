SELECT opeid, count(*) AS approx_records, (sum(count(*)) OVER ())::BIGINT AS total_records
FROM typed_scorecard
WHERE opeid IS NOT NULL
GROUP BY opeid
QUALIFY approx_records * 500 >= total_records
