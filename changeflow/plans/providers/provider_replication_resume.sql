-- uses: provider_changes
SELECT seq, msg_key, msg_value,
       CASE WHEN arrived_at < TIMESTAMP '2026-03-21' THEN 1 WHEN arrived_at < TIMESTAMP '2026-04-10' THEN 2 ELSE 3 END
           AS run_no
FROM provider_changes
QUALIFY run_no = min(run_no) OVER (PARTITION BY id ORDER BY seq DESC)
