-- uses: exchange_rates_append
SELECT *
FROM exchange_rates_append
WHERE base_currency = 'USD' AND target_currency IS NOT NULL AND rate > 0 AND updated_at IS NOT NULL
