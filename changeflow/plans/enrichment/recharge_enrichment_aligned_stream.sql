-- uses: enriched_recharges
SELECT seq, id AS recharge_id, op, dim_hit, message FROM enriched_recharges
