-- uses: ring_edges
SELECT origin, gforms, a.n AS ring_points, a.was_closed, CASE
    WHEN bool_and(a.dx * b.dy = a.dy * b.dx) THEN 'degenerate'
    WHEN bool_or(CASE
        WHEN a.i = b.i THEN false
        WHEN b.i - a.i IN (1, a.n - 1)
            THEN a.dx * b.dy = a.dy * b.dx AND a.dx * b.dx + a.dy * b.dy < 0
        ELSE a.x + least(a.dx, 0) <= b.x + greatest(b.dx, 0)
            AND b.x + least(b.dx, 0) <= a.x + greatest(a.dx, 0)
            AND a.y + least(a.dy, 0) <= b.y + greatest(b.dy, 0)
            AND b.y + least(b.dy, 0) <= a.y + greatest(a.dy, 0)
            AND sign(a.dx * (b.y - a.y) - a.dy * (b.x - a.x))
                * sign(a.dx * (b.y + b.dy - a.y) - a.dy * (b.x + b.dx - a.x)) <= 0
            AND sign(b.dx * (a.y - b.y) - b.dy * (a.x - b.x))
                * sign(b.dx * (a.y + a.dy - b.y) - b.dy * (a.x + a.dx - b.x)) <= 0
    END) THEN 'crossed'
    ELSE 'simple'
END AS verdict
FROM ring_edges AS a JOIN ring_edges AS b USING (origin, gforms)
WHERE a.i <= b.i
GROUP BY origin, gforms, a.n, a.was_closed
