SELECT employment_sk, manager_quality,
       (-4.2 + 0.5 * tenure_new + 0.9 * tenure_1yr + 0.6 * tenure_4yr + 0.8 * low_band_position
        + 1.1 * very_low_engagement + 0.4 * low_engagement + 0.7 * poor_manager
        + 0.5 * high_overtime + 0.3 * long_commute)::DOUBLE AS log_odds,
       least(0.35, greatest(0.002, 1 / (1 + exp(-log_odds)))) AS hazard
FROM {{hazard_conditions}}
