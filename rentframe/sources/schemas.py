"""Explicit schemas for the inputs that require them: CSV exports and streaming sources."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_INT = IntegerType()
_BIGINT = LongType()
_DOUBLE = DoubleType()


def _schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


# The 45 columns of an exported ad, in file order. The price is the last column.
EXPORT = _schema(
    id_grid=_BIGINT,
    meslisting=_TEXT,
    tipopropiedad=_TEXT,
    stotalm2=_DOUBLE,
    sconstrm2=_DOUBLE,
    dormitorios=_INT,
    banos=_INT,
    ambientes=_INT,
    sitioorigen=_TEXT,
    amoblado=_TEXT,
    antiguedad=_TEXT,
    cisterna=_TEXT,
    accesointernet=_TEXT,
    businesscenter=_TEXT,
    gimnasio=_TEXT,
    laundry=_TEXT,
    calefaccion=_TEXT,
    salondeusosmul=_TEXT,
    aireac=_TEXT,
    recepcion=_TEXT,
    estacionamiento=_TEXT,
    jacuzzi=_TEXT,
    areajuegosinfantiles=_TEXT,
    chimenea=_TEXT,
    ascensor=_TEXT,
    salonfiestas=_TEXT,
    seguridad=_TEXT,
    pileta=_TEXT,
    cocheras=_INT,
    pistajogging=_DOUBLE,
    estacionamientovisitas=_TEXT,
    lobby=_DOUBLE,
    localescomerciales=_DOUBLE,
    sistcontraincendios=_TEXT,
    areaparrillas=_DOUBLE,
    canchatennis=_TEXT,
    areacine=_TEXT,
    ite_add_city_name=_TEXT,
    ite_add_state_name=_TEXT,
    ite_add_neighborhood_name=_TEXT,
    ite_tipo_prod=_TEXT,
    longitude=_DOUBLE,
    latitude=_DOUBLE,
    year=_INT,
    precio_pesos_constantes=_DOUBLE,
)

LISTINGS = StructType([StructField("row_id", _BIGINT), *EXPORT.fields])

HOLDOUT_LISTINGS = StructType([StructField("id", _BIGINT), *EXPORT.fields[:-1]])

EXPORT_LINES = _schema(line_id=_BIGINT, file_name=_TEXT, line=_TEXT)

AD_EVENTS = _schema(
    event_id=_BIGINT,
    ad_id=_BIGINT,
    event_type=_TEXT,
    event_ts=TimestampNTZType(),
    received_ts=TimestampNTZType(),
    ite_add_state_name=_TEXT,
    ite_add_city_name=_TEXT,
    ite_add_neighborhood_name=_TEXT,
    stotalm2=_DOUBLE,
    ambientes=_INT,
    exact_longitude=_DOUBLE,
    exact_latitude=_DOUBLE,
    precio_pesos=_DOUBLE,
)

STREAMED_TABLES = {
    "listings": LISTINGS,
    "holdout_listings": HOLDOUT_LISTINGS,
    "export_lines": EXPORT_LINES,
    "ad_events": AD_EVENTS,
}
