-- uses: paired_days
SELECT * FROM paired_days WHERE abs_gap_pct >= 25
