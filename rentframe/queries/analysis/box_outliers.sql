-- uses: box_values, box_stats
SELECT column_name, value, count(*) AS n
FROM box_values JOIN box_stats USING (column_name)
WHERE value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)
GROUP BY ALL
