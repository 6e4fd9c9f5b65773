-- uses: bin_summary
SELECT * EXCLUDE (is_mag) FROM bin_summary WHERE completeness >= 50 AND contamination <= 30
