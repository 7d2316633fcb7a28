"""Fixed schemas of the ten source tables of the rental chain.

Every reader enforces these, so a file whose column cannot be read as the
declared type fails the job instead of silently changing a result.
"""

from __future__ import annotations

from pyspark.sql import types as T

_TS = T.TimestampNTZType()

#: The wider group's film catalogue, a table of its own system.
GROUP_FILM_SCHEMA = T.StructType([
    T.StructField("group_film_id", T.LongType()),
    T.StructField("description", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "store": T.StructType([
        T.StructField("store_id", T.IntegerType()),
        T.StructField("manager_staff_id", T.IntegerType()),
        T.StructField("address", T.StringType()),
        T.StructField("last_update", _TS),
    ]),
    "category": T.StructType([
        T.StructField("category_id", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("last_update", _TS),
    ]),
    "actor": T.StructType([
        T.StructField("actor_id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("last_update", _TS),
    ]),
    "renter": T.StructType([
        T.StructField("customer_id", T.LongType()),
        T.StructField("store_id", T.IntegerType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("active", T.BooleanType()),
        T.StructField("create_date", T.DateType()),
        T.StructField("last_update", _TS),
    ]),
    "film": T.StructType([
        T.StructField("film_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("release_year", T.IntegerType()),
        T.StructField("rental_duration", T.IntegerType()),
        T.StructField("rental_rate", T.DecimalType(4, 2)),
        T.StructField("length", T.IntegerType()),
        T.StructField("replacement_cost", T.DecimalType(5, 2)),
        T.StructField("rating", T.StringType()),
        T.StructField("special_features", T.ArrayType(T.StringType())),
        T.StructField("last_update", _TS),
    ]),
    "film_category": T.StructType([
        T.StructField("film_id", T.LongType()),
        T.StructField("category_id", T.IntegerType()),
        T.StructField("last_update", _TS),
    ]),
    "film_actor": T.StructType([
        T.StructField("film_id", T.LongType()),
        T.StructField("actor_id", T.LongType()),
        T.StructField("last_update", _TS),
    ]),
    "inventory": T.StructType([
        T.StructField("inventory_id", T.LongType()),
        T.StructField("film_id", T.LongType()),
        T.StructField("store_id", T.IntegerType()),
        T.StructField("last_update", _TS),
    ]),
    "rental": T.StructType([
        T.StructField("rental_id", T.LongType()),
        T.StructField("rental_date", _TS),
        T.StructField("inventory_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("return_date", _TS),
        T.StructField("staff_id", T.IntegerType()),
        T.StructField("last_update", _TS),
    ]),
    "payment": T.StructType([
        T.StructField("payment_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("staff_id", T.IntegerType()),
        T.StructField("rental_id", T.LongType()),
        T.StructField("amount", T.DecimalType(5, 2)),
        T.StructField("payment_date", _TS),
    ]),
}

SOURCE_TABLES: tuple[str, ...] = tuple(SCHEMAS)

# Columns that the loads promise are never NULL, per table.
NEVER_NULL: dict[str, tuple[str, ...]] = {
    "store": ("store_id", "manager_staff_id", "address", "last_update"),
    "category": ("category_id", "name", "last_update"),
    "actor": ("actor_id", "first_name", "last_name", "last_update"),
    "renter": ("customer_id", "store_id", "first_name", "last_name", "active",
               "create_date", "last_update"),
    "film": ("film_id", "title", "release_year", "rental_duration", "rental_rate",
             "replacement_cost", "rating", "last_update"),
    "film_category": ("film_id", "category_id", "last_update"),
    "film_actor": ("film_id", "actor_id", "last_update"),
    "inventory": ("inventory_id", "film_id", "store_id", "last_update"),
    "rental": ("rental_id", "rental_date", "inventory_id", "customer_id", "staff_id",
               "last_update"),
    "payment": ("payment_id", "customer_id", "staff_id", "amount", "payment_date"),
}

# How a repeated row is recognised: rows equal in these columns are copies of one row.
COPY_KEYS: dict[str, tuple[str, ...]] = {
    "store": ("store_id",),
    "category": ("category_id",),
    "actor": ("actor_id",),
    "renter": ("customer_id",),
    "film": ("film_id",),
    "film_category": ("film_id", "category_id"),
    "film_actor": ("film_id", "actor_id"),
    "inventory": ("inventory_id",),
    "rental": ("rental_id",),
    "payment": ("payment_id",),
}
