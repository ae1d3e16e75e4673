"""The warehouse schema's integrity rules, as data.

Parquet enforces no keys, so the rules the warehouse schema declares (primary
and unique keys, NOT NULL columns, foreign keys, allowed values and text
lengths) are listed here and checked by
:func:`pitlane.plans.integrity.check_constraints`.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class TableRules:
    keys: tuple[tuple[str, ...], ...] = ()          # primary and unique keys
    not_null: tuple[str, ...] = ()
    lengths: dict[str, int] = field(default_factory=dict)   # longest allowed text
    references: tuple[tuple[str, str, str], ...] = ()        # (column, parent table, parent column)
    allowed: dict[str, tuple[str, ...]] = field(default_factory=dict)


#: Rules of the warehouse tables.
RULES: dict[str, TableRules] = {
    "continents": TableRules(keys=(("code",),), not_null=("code", "name"), lengths={"code": 2, "name": 50}),
    "countries": TableRules(
        keys=(("id",), ("code",)), not_null=("id", "code", "name"),
        lengths={"code": 2, "name": 200, "continent_code": 2, "wikipedia_link": 500,
                 "capital": 200, "nationality": 100},
        references=(("continent_code", "continents", "code"),)),
    "time_zones": TableRules(
        keys=(("id",), ("name",)), not_null=("id", "name"), lengths={"country_code": 2, "name": 100}),
    "feature_codes": TableRules(
        keys=(("id",), ("feature_class", "feature_code")), not_null=("id", "feature_class", "feature_code"),
        lengths={"feature_class": 1, "feature_code": 10, "name": 200}),
    "regions": TableRules(
        keys=(("id",), ("code",)), not_null=("id", "code", "name"),
        lengths={"code": 20, "local_code": 10, "name": 200, "continent_code": 2, "country_code": 2, "wikipedia_link": 500},
        references=(("continent_code", "continents", "code"),)),
    "iso_language_codes": TableRules(
        keys=(("id",),), not_null=("id",), lengths={"iso_639_3": 3, "iso_639_2": 10, "iso_639_1": 2, "language_name": 200}),
    "airport_types": TableRules(keys=(("id",), ("type",)), not_null=("id", "type"), lengths={"type": 50}),
    "seasons": TableRules(keys=(("season",),), not_null=("season",)),
    "circuits": TableRules(
        keys=(("circuit_id",),), not_null=("circuit_id", "name"),
        lengths={"circuit_id": 100, "name": 200, "locality": 100, "country": 100, "wikipedia_url": 500}),
    "constructors": TableRules(
        keys=(("id",), ("constructor_id",)), not_null=("id", "constructor_id", "name"),
        lengths={"constructor_id": 100, "name": 200, "nationality": 100, "wikipedia_url": 500},
        references=(("country_id", "countries", "id"),)),
    "drivers": TableRules(
        keys=(("id",), ("driver_id",)), not_null=("id", "driver_id", "given_name", "family_name"),
        lengths={"driver_id": 100, "driver_ref": 100, "given_name": 100, "family_name": 100,
                 "nationality": 100},
        references=(("country_id", "countries", "id"),)),
    "races": TableRules(
        keys=(("race_id",),), not_null=("race_id", "season", "round", "race_name"),
        lengths={"race_id": 20, "race_name": 200, "circuit_id": 100},
        references=(("season", "seasons", "season"),)),
    "qualifying": TableRules(
        keys=(("id",),), not_null=("id", "race_id", "driver_id", "constructor_id"),
        lengths={"race_id": 20, "driver_id": 100, "constructor_id": 100, "q1": 20, "q2": 20, "q3": 20}),
    "results": TableRules(
        keys=(("id",),), not_null=("id", "race_id", "driver_id", "constructor_id", "position_order"),
        lengths={"race_id": 20, "driver_id": 100, "constructor_id": 100, "status": 100}),
    "constructor_standings": TableRules(
        keys=(("id",),), not_null=("id", "season", "round", "constructor_id"), lengths={"constructor_id": 100}),
    "driver_standings": TableRules(
        keys=(("id",),), not_null=("id", "season", "round", "driver_id"), lengths={"driver_id": 100}),
    "cities": TableRules(
        keys=(("id",),), not_null=("id", "name"),
        lengths={"name": 200, "ascii_name": 200, "feature_class": 1, "feature_code": 10,
                 "country_code": 2, "cc2": 200, "admin1_code": 20, "admin2_code": 80,
                 "admin3_code": 20, "admin4_code": 20, "time_zone_name": 100}),
    "airports": TableRules(
        keys=(("id",), ("ident",)), not_null=("id", "ident", "name"),
        lengths={"ident": 10, "name": 300, "continent_code": 2, "country_code": 2, "iso_region": 20,
                 "municipality": 200, "scheduled_service": 5, "icao_code": 10, "iata_code": 10,
                 "gps_code": 10, "local_code": 10},
        references=(("airport_type_id", "airport_types", "id"),)),
    "users": TableRules(
        keys=(("userid",), ("login",)), not_null=("userid", "login", "role"),
        lengths={"login": 150, "role": 20},
        allowed={"role": ("admin", "constructor", "driver")}),
    "users_log": TableRules(
        keys=(("id",),), not_null=("id", "userid", "action", "ts"), lengths={"action": 20},
        references=(("userid", "users", "userid"),),
        allowed={"action": ("LOGIN", "LOGOUT")}),
}
