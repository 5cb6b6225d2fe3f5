SELECT photo_id, taken_at,
       epoch_ms(taken_at) - epoch_ms(date_trunc('year', taken_at)) AS year_ms,
       (epoch_ms(taken_at) - epoch_ms(date_trunc('year', taken_at))) / 31622399000 * 100 AS season_s
FROM ({points})
