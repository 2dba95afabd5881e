-- uses: daily_loss_series
SELECT side, day, units, median(units::DOUBLE) OVER recent AS baseline, mad(units::DOUBLE) OVER recent AS spread,
    (units - baseline) / greatest(spread, 1) AS score
FROM daily_loss_series
WINDOW recent AS (PARTITION BY side ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER recent = 28 AND score >= 4
