SELECT DISTINCT *
FROM cuota_credito
QUALIFY nro_cuota = max(nro_cuota) OVER (PARTITION BY nro_solic_credito)
