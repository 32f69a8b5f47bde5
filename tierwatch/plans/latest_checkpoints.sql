-- Each host's newest saved controller size.
SELECT host, checkpoint_id, window_start, size_bytes, written_at
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY host ORDER BY window_start DESC, written_at DESC, checkpoint_id DESC
    ) AS rn
    FROM size_checkpoints
)
WHERE rn = 1
