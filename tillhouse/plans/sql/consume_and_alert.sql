-- uses: alerts_after_buffer, raised_alerts
SELECT *, false AS is_stale FROM alerts_after_buffer
UNION ALL
SELECT *, true FROM raised_alerts ANTI JOIN alerts_after_buffer USING (alert_id)
