-- Each date with the rate of its last valid sheet row.
-- uses: load_time_dimension
SELECT * FROM load_time_dimension QUALIFY row_no = max(row_no) OVER (PARTITION BY date)
