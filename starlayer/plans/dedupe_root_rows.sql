-- Distinct rental-item pairs.
SELECT DISTINCT idwypo, idnosnik FROM etlwypo_nos
