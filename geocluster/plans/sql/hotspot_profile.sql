WITH t AS ({timed_city16}),
monthly AS (
  SELECT cluster_id, month(taken_at) AS month, count(*) AS n FROM t GROUP BY 1, 2
),
peak AS (
  SELECT cluster_id, CAST(arg_min(month, (-n, month)) AS INTEGER) AS peak_month FROM monthly GROUP BY 1
),
agg AS (
  SELECT cluster_id, count(*) AS n_photos, count(DISTINCT photo_id) AS n_ids, avg(distance_m) AS mean_m,
         avg(sin(season_s * pi() / 50)) AS ms, avg(cos(season_s * pi() / 50)) AS mc, avg(season_s) AS mean_t,
         min(taken_at) AS first_taken_at, max(taken_at) AS last_taken_at
  FROM t GROUP BY cluster_id
)
SELECT a.cluster_id, a.n_photos, a.n_ids, a.mean_m,
       CASE WHEN sqrt(ms * ms + mc * mc) < 1e-9 THEN mean_t ELSE fmod(atan2(ms, mc) * 50 / pi() + 100, 100) END AS season_s,
       p.peak_month, a.first_taken_at, a.last_taken_at
FROM agg a JOIN peak p USING (cluster_id)
