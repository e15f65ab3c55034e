"""Fixed vocabularies of the crawl and of the classified-ad feeds.

The portals send and expect exactly these values, so they must stay exactly as written.
"""

from __future__ import annotations

# HTTP statuses the crawler treats as handled errors (404 and 502 are deliberately absent).
LISTED_ERROR_CODES = [400, 401, 402, 403, 405, 406, 407, 408, 409, 410, 411, 412, 413, 414,
                      415, 416, 417, 500, 501, 503, 504, 505]

# Street-type spellings found at the start of Spanish addresses, and the standard type of each.
STREET_TYPES = {
    "CALLE": ["c/", "c", "c.", "calle"],
    "AVENIDA": ["av", "av.", "av/", "avda", "avda.", "avenida"],
    "PASEO": ["paseo", "pso", "pso."],
    "PLAZA": ["plaza", "pza", "pza."],
    "VÍA": ["vía", "via"],
    "CALLEJÓN": ["callejon", "callejón"],
    "CAMINO": ["camino"],
    "CARRETERA": ["carretera", "ctra", "ctra."],
    "PASAJE": ["pasaje"],
}

# Operations an ad may offer.
OPERATIONS = ["BUY", "RENT"]

# Property unit types an ad may describe.
UNIT_TYPES = ["FLAT", "HOUSE", "LAND", "PREMISES", "STORAGE", "GARAGE", "NAVE", "BUSINESS",
              "OFFICE", "BUILDING"]

# Top-level keys of a classified-ad document.
AD_KEYS = ["id", "promotionId", "typeId", "subtypeId", "isNew", "features", "transactions",
           "address", "date", "description", "detail", "advertiser"]

# Keys of a listing object that the flattening reads.
EXPECTED_LISTING_KEYS = ["id", "bathrooms", "bathroom_label", "bedrooms", "beds", "lat", "lng",
                         "localized_city", "localized_neighborhood", "public_address",
                         "guest_label", "person_capacity", "preview_amenities",
                         "room_and_property_type", "room_type_category", "room_type",
                         "space_type", "host_thumbnail_url", "user"]

# Key-pattern extraction rules, in matching order; "id" must match exactly, the others match
# any key that contains the rule name.
KEY_PATTERN_RULES = ["bathrooms", "bathroom_label", "bedrooms", "beds", "id", "lat", "lng",
                     "localized_city", "localized_neighborhood", "public_address", "guest_label",
                     "person_capacity", "preview_amenities", "room_and_property_type",
                     "room_type_category", "room_type", "space_type", "host_thumbnail_url"]
EXACT_KEY_RULES = {"id"}

# Column titles of the flat CSV export, in order.
EXPORT_HEADER = [
    "Fuente", "TIPO DE HAB Y PROPIEDAD", "CATEGORIA DEL TIPO DE HABITACIÓN", "TIPO DE HABITACIÓN",
    "TIPO DE ESPACIO", "CAPACIDAD", "HUÉSPEDES", "PREVISUALIZACION DE CARACTERISTICAS",
    "HABITACIONES", "CAMAS", "BAÑOS", "BAÑOS COMPARTIDOS", "TIPO DE TARIFA", "TARIFA",
    "TARIFA CON SERVICIO", "FACTOR DE DESCUENTO SEMANAL", "FACTOR DE DESCUENTO MENSUAL",
    "LATITUD", "LONGITUD", "BARRIO", "CIUDAD", "DIRECCION PÚBLICA", "NOMBRE DEL DUEÑO",
    "ID DEL DUEÑO", "URL DE FOTO DEL DUEÑO", "ID", "URL",
]

# Columns of the export, in the same order as EXPORT_HEADER.
EXPORT_COLUMNS = [
    "source", "room_and_property_type", "room_type_category", "room_type", "space_type",
    "person_capacity", "guest_label", "preview_amenities", "bedrooms", "beds", "bathrooms",
    "bathroom_label", "rate_type", "rate", "rate_with_fee", "weekly_factor", "monthly_factor",
    "lat", "lng", "neighborhood", "city", "public_address", "host_name", "host_id",
    "host_photo_url", "listing_id", "url",
]
