-- uses: enriched_recharges
SELECT seq, id AS recharge_id, if(seq <= 300000000000, 1, 2) AS run_no, dim_hit, message FROM enriched_recharges
