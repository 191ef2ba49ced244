-- The recharges whose last change is an upsert.
-- uses: recharge_changes
SELECT * FROM recharge_changes
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1 AND op <> 'd'
