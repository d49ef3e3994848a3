-- uses: period_holdings
SELECT * EXCLUDE (period) FROM period_holdings WHERE period = TIMESTAMP '3999-11-01'
