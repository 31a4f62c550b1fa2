"""Column names of the stored tables, in their fixed order.

These follow the export layout of the three source feeds: eight rainfall
regions, 28 GDP sectors, nine activity (Imacec) indices and one retail sales
index, then the price.
"""

# Rainfall regions, in export order.
RAIN_COLUMNS = (
    "Coquimbo",
    "Valparaiso",
    "Metropolitana_de_Santiago",
    "Libertador_Gral__Bernardo_O_Higgins",
    "Maule",
    "Biobio",
    "La_Araucania",
    "Los_Rios",
)

# GDP by sector (dotted integers), in stored order.
PIB_COLUMNS = (
    "PIB_Agropecuario_silvicola",
    "PIB_Pesca",
    "PIB_Mineria",
    "PIB_Mineria_del_cobre",
    "PIB_Otras_actividades_mineras",
    "PIB_Industria_Manufacturera",
    "PIB_Alimentos",
    "PIB_Bebidas_y_tabaco",
    "PIB_Textil",
    "PIB_Maderas_y_muebles",
    "PIB_Celulosa",
    "PIB_Refinacion_de_petroleo",
    "PIB_Quimica",
    "PIB_Minerales_no_metalicos_y_metalica_basica",
    "PIB_Productos_metalicos",
    "PIB_Electricidad",
    "PIB_Construccion",
    "PIB_Comercio",
    "PIB_Restaurantes_y_hoteles",
    "PIB_Transporte",
    "PIB_Comunicaciones",
    "PIB_Servicios_financieros",
    "PIB_Servicios_empresariales",
    "PIB_Servicios_de_vivienda",
    "PIB_Servicios_personales",
    "PIB_Administracion_publica",
    "PIB_a_costo_de_factores",
    "PIB",
)

# Monthly activity indices (index values near 100), in stored order.
IMACEC_COLUMNS = (
    "Imacec_empalmado",
    "Imacec_produccion_de_bienes",
    "Imacec_minero",
    "Imacec_industria",
    "Imacec_resto_de_bienes",
    "Imacec_comercio",
    "Imacec_servicios",
    "Imacec_a_costo_de_factores",
    "Imacec_no_minero",
)

# Retail sales index as landed, and its stored name.
IVCM_RAW = "Indice_de_ventas_comercio_real_no_durables_IVCM"
IVCM = "IVCM_num"

RAIN_DATE = "date"
BANK_PERIOD = "Periodo"
PRICE_YEAR, PRICE_MONTH, PRICE = "Anio", "Mes", "Precio_leche"

INDEX_RAW_COLUMNS = IMACEC_COLUMNS + (IVCM_RAW,)

# The 46 stored feature columns and the 47 value columns that windows run over.
FEATURE_COLUMNS = RAIN_COLUMNS + PIB_COLUMNS + IMACEC_COLUMNS + (IVCM,)
VALUE_COLUMNS = FEATURE_COLUMNS + (PRICE,)

MEAN_SUFFIX, STD_SUFFIX, LAG_SUFFIX = "_shift3_mean", "_shift3_std", "_mes_anterior"

# The 141 model features: all means, then all standard deviations, then all lags.
MATRIX_FEATURES = (
    tuple(c + MEAN_SUFFIX for c in VALUE_COLUMNS)
    + tuple(c + STD_SUFFIX for c in VALUE_COLUMNS)
    + tuple(c + LAG_SUFFIX for c in VALUE_COLUMNS)
)

TABLES = ("features", "target")
