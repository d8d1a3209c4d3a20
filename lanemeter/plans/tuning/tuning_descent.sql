-- uses: measured_rows
WITH RECURSIVE configurations AS (
    SELECT lane, num_mail, load_mode, settings, five,
           sum(hundredths)::DOUBLE / (100 * sum(points)) AS score_s
    FROM measured_rows
    WHERE num_mail IS NOT NULL AND load_mode IS NOT NULL AND settings IS NOT NULL
    GROUP BY ALL
), steps AS (
    SELECT lane, num_mail, load_mode, a.settings AS final_settings,
           first(b.settings ORDER BY b.score_s, b.settings) AS better, min(b.score_s) AS better_s
    FROM configurations AS a JOIN configurations AS b USING (lane, num_mail, load_mode)
    WHERE b.score_s < a.score_s AND len([i FOR i IN range(1, 6) IF a.five[i] <> b.five[i]]) = 1
    GROUP BY ALL
), walk AS (
    SELECT lane, num_mail, load_mode, settings, score_s, 0 AS moves,
           settings AS final_settings, score_s AS final_score_s
    FROM configurations
    UNION ALL
    SELECT lane, num_mail, load_mode, settings, score_s, moves + 1, better, better_s
    FROM walk JOIN steps USING (lane, num_mail, load_mode, final_settings)
)
SELECT *
FROM walk
QUALIFY moves = max(moves) OVER (PARTITION BY lane, num_mail, load_mode, settings)
