-- uses: breadth_rotation
SELECT * REPLACE (NULL::DOUBLE AS momentum_1w, 0::BIGINT AS adv, 0::BIGINT AS "dec", 0::BIGINT AS no_change,
                  NULL::DOUBLE AS adv_dec_ratio)
FROM breadth_rotation
