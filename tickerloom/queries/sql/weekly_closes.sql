-- Each symbol's last bar of every week, with its unrounded reward factors and its forward return.
-- uses: measured_bars
SELECT *,
       coalesce(((close - close_5ago) / nullif(atr_14, 0) + 5) / 10, 0).greatest(0).least(1) AS mom,
       coalesce(((sma_20 - sma_50) / nullif(sma_50, 0) + 0.1) / 0.3, 0).greatest(0).least(1) AS trend,
       coalesce((close - bb_dn) / nullif(bb_up - bb_dn, 0), 0).greatest(0).least(1) AS band,
       coalesce((volume / nullif(volume_20, 0) - 1) / 1.5, 0).greatest(0).least(1) AS surge,
       CASE WHEN lead(week_start) OVER weeks = week_start + 7 AND close > 0 AND lead(close) OVER weeks > 0
            THEN lead(close) OVER weeks / close - 1 END AS forward_return
FROM (FROM measured_bars QUALIFY date = max(date) OVER (PARTITION BY symbol, week_start))
WINDOW weeks AS (PARTITION BY symbol ORDER BY week_start)
