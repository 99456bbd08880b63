"""Column names and cleaning and preprocessing settings for the listings data."""

from dataclasses import replace
from datetime import date

from pyspark.sql.types import StringType

from rentframe.operators.cleaning import (
    CleaningSettings,
    CombinedFlag,
    DateFeatures,
    PartOfTotal,
)
from rentframe.operators.encoding import Level
from rentframe.operators.preprocessing import PreprocessingSettings
from rentframe.sources.schemas import EXPORT

ROW_ID = "row_id"
HOLDOUT_ID = "id"
PRICE = "precio_pesos_constantes"
SURFACE = "stotalm2"
BUILT_SURFACE = "sconstrm2"
ROOMS = "ambientes"
AGE = "antiguedad"
ZONE = "ite_add_state_name"
CITY = "ite_add_city_name"
NEIGHBORHOOD = "ite_add_neighborhood_name"
CONDITION = "ite_tipo_prod"
LISTING_DATE = "meslisting"
YEAR = "year"
MONTH = "mes_listing"
ELAPSED_MONTHS = "meses_desde_comienzo"
COORDINATES = ("longitude", "latitude")

# Aliases for the place columns in reports.
PLACE_LABELS = {ZONE: "zone_name", CITY: "city", NEIGHBORHOOD: "neighborhood"}
PLACE_HIERARCHY = (Level("city", CITY), Level("neighborhood", NEIGHBORHOOD))

COUNTS = ("dormitorios", "banos", ROOMS, "cocheras")
MEASURES = ("id_grid", SURFACE, BUILT_SURFACE, AGE, *COORDINATES)
NUMERIC_FEATURES = (*MEASURES, *COUNTS)
RAW_CATEGORICALS = tuple(
    field.name
    for field in EXPORT
    if field.dataType == StringType() and field.name != AGE
)

# The 20 amenity flags: those correlated with rent, two synonyms for a function room, and weak predictors.
AMENITIES = (
    "amoblado",
    "businesscenter",
    "gimnasio",
    "laundry",
    "calefaccion",
    "aireac",
    "recepcion",
    "estacionamiento",
    "jacuzzi",
    "seguridad",
    "pileta",
    "canchatennis",
)
FUNCTION_ROOM = CombinedFlag("sum", ("salondeusosmul", "salonfiestas"))
WEAK_FLAGS = (
    "cisterna",
    "accesointernet",
    "areajuegosinfantiles",
    "chimenea",
    "ascensor",
    "estacionamientovisitas",
)
RAW_FLAGS = (*AMENITIES, *FUNCTION_ROOM.inputs, *WEAK_FLAGS)
CLEAN_FLAGS = (*AMENITIES, FUNCTION_ROOM.name)

# Columns that are constant, nearly empty, or contain only nulls and zeros.
EMPTY_COLUMNS = (
    "tipopropiedad",
    "sitioorigen",
    "pistajogging",
    "lobby",
    "localescomerciales",
    "sistcontraincendios",
    "areaparrillas",
    "areacine",
)

# Conservative cleaning that keeps all flags so their usefulness can be evaluated.
FIRST_PASS_CLEANING = CleaningSettings(
    drop=EMPTY_COLUMNS,
    flags=RAW_FLAGS,
    age=AGE,
    dates=DateFeatures(
        LISTING_DATE,
        origin=date(2021, 1, 1),
        elapsed_name=ELAPSED_MONTHS,
        month_name=MONTH,
    ),
    non_negative=("cocheras", "banos"),
    non_zero_surfaces=(SURFACE, BUILT_SURFACE),
    non_zero_rooms=(ROOMS,),
    rooms=PartOfTotal("dormitorios", ROOMS),
    surfaces=PartOfTotal(BUILT_SURFACE, SURFACE),
)

CLEANING = replace(
    FIRST_PASS_CLEANING,
    drop=(*EMPTY_COLUMNS, *WEAK_FLAGS),
    flags=(*AMENITIES, *FUNCTION_ROOM.inputs),
    merge=FUNCTION_ROOM,
)

# Amenities that are too rare to be informative individually.
LUXURY = CombinedFlag(
    "luxuryamenities",
    ("businesscenter", "recepcion", "estacionamiento", "jacuzzi", "canchatennis"),
)

PREPROCESSING = PreprocessingSettings(
    log=(PRICE, SURFACE, BUILT_SURFACE, AGE),
    cap=(*COUNTS, SURFACE, BUILT_SURFACE),
    cap_quantiles=(0.01, 0.99),
    standardize=MEASURES,
    any_flag=LUXURY,
)

# Feature selection from the analysis: reception is uninformative and parking does not indicate luxury. Cell ID is
# redundant with latitude, built area is redundant with total area, and age is only weakly correlated with rent.
MODEL_LUXURY = replace(LUXURY, inputs=("businesscenter", "jacuzzi", "canchatennis"))
MODEL_PREPROCESSING = replace(PREPROCESSING, any_flag=MODEL_LUXURY)
REDUNDANT_FEATURES = (AGE, "id_grid", BUILT_SURFACE, "recepcion", *MODEL_LUXURY.inputs)
MODEL_FLAGS = (
    *(name for name in CLEAN_FLAGS if name not in REDUNDANT_FEATURES),
    LUXURY.name,
)
