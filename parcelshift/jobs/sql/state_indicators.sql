-- needs: order_regions
SELECT order_id, COLUMNS('^state_')::INT
FROM (
    PIVOT (SELECT order_id, 'state_' || lower(if(region IS NULL, NULL, state_code)) AS state FROM order_regions)
    ON state IN (
        state_ak, state_al, state_ar, state_az, state_ca, state_co, state_ct, state_dc, state_de, state_fl, state_ga,
        state_hi, state_ia, state_id, state_il, state_in, state_ks, state_ky, state_la, state_ma, state_md, state_me,
        state_mi, state_mn, state_mo, state_ms, state_mt, state_nc, state_nd, state_ne, state_nh, state_nj, state_nm,
        state_nv, state_ny, state_oh, state_ok, state_or, state_pa, state_ri, state_sc, state_sd, state_tn, state_tx,
        state_ut, state_va, state_vt, state_wa, state_wi, state_wv, state_wy)
    USING count(*)
    GROUP BY order_id
)
