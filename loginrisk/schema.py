"""Table schemas: columns, types and the constraints enforced at load time."""

from __future__ import annotations

from dataclasses import dataclass

ID_TYPE = "bigint"
TEXT_TYPE = "string"
TIME = "timestamp_ntz"
COORDINATE_TYPE = "decimal(9,6)"


@dataclass(frozen=True)
class Field:
    """A column definition. ``max_length`` counts Unicode code points."""

    name: str
    type: str
    max_length: int | None = None
    required: bool = False
    unique: bool = False
    defaults_to_load_time: bool = False


@dataclass(frozen=True)
class Table:
    """A named table schema. In the warehouse tables, the first field is the primary key."""

    name: str
    fields: tuple[Field, ...]

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{field.name}` {field.type}" for field in self.fields)


USERS = Table(
    "dim_user",
    (
        Field("user_id", ID_TYPE),
        Field("username", TEXT_TYPE, 50, required=True, unique=True),
        Field("full_name", TEXT_TYPE, 100),
        Field("department", TEXT_TYPE, 50),
        Field("role", TEXT_TYPE, 50),
        Field("created_at", TIME, defaults_to_load_time=True),
    ),
)

DEVICES = Table(
    "dim_device",
    (
        Field("device_id", ID_TYPE),
        Field("device_fingerprint", TEXT_TYPE, 100, required=True, unique=True),
        Field("device_type", TEXT_TYPE, 30),
        Field("os", TEXT_TYPE, 30),
        Field("first_seen", TIME, defaults_to_load_time=True),
    ),
)

LOCATIONS = Table(
    "dim_location",
    (
        Field("location_id", ID_TYPE),
        Field("city", TEXT_TYPE, 100),
        Field("country", TEXT_TYPE, 100),
        Field("latitude", COORDINATE_TYPE),
        Field("longitude", COORDINATE_TYPE),
    ),
)

APPLICATIONS = Table(
    "dim_application",
    (
        Field("application_id", ID_TYPE),
        Field("app_name", TEXT_TYPE, 100, required=True, unique=True),
        Field("sensitivity_level", TEXT_TYPE, 20),
    ),
)

LOGINS = Table(
    "fact_login_events",
    (
        Field("event_id", ID_TYPE),
        Field("user_id", ID_TYPE),
        Field("device_id", ID_TYPE),
        Field("location_id", ID_TYPE),
        Field("application_id", ID_TYPE),
        Field("event_timestamp", TIME, required=True),
        Field("login_status", TEXT_TYPE, 20, required=True),
        Field("ip_address", TEXT_TYPE, 45),
    ),
)

# Logins reference each dimension through a nullable foreign key with the same name as the dimension's primary key.
DIMENSIONS = (USERS, DEVICES, LOCATIONS, APPLICATIONS)
WAREHOUSE_TABLES = (*DIMENSIONS, LOGINS)

# Break timestamp ties by event ID so that results are deterministic.
LOGIN_ORDER = ("event_timestamp", "event_id")

LANDING_LINES = Table(
    "landing_lines",
    (
        Field("line_id", ID_TYPE),
        Field("load_no", "int"),
        Field("table_name", TEXT_TYPE),
        Field("file_name", TEXT_TYPE),
        Field("line", TEXT_TYPE),
    ),
)

LOGIN_FEED = Table(
    "login_feed",
    (Field("delivery_id", ID_TYPE), *LOGINS.fields, Field("received_at", TIME)),
)

USER_FEED = Table(
    "user_feed",
    (
        Field("change_id", ID_TYPE),
        *(field for field in USERS.fields if field.type == TEXT_TYPE),
        Field("changed_at", TIME),
    ),
)

INCIDENTS = Table(
    "incident_events",
    (
        *LOGINS.fields,
        Field("incident_id", ID_TYPE),
        Field("scenario", TEXT_TYPE),
        Field("silence_after", TIME),
    ),
)

VERDICTS = Table(
    "analyst_verdicts",
    (
        Field("verdict_id", ID_TYPE),
        Field("event_id", ID_TYPE),
        Field("analyst", TEXT_TYPE),
        Field("verdict", TEXT_TYPE),
        Field("decided_at", TIME),
        Field("note", TEXT_TYPE),
    ),
)

ALLOWLIST = Table(
    "location_allowlist", (Field("user_id", ID_TYPE), Field("location_id", ID_TYPE))
)

VPN_EXITS = Table(
    "vpn_exits",
    (
        Field("cidr", TEXT_TYPE),
        Field("provider", TEXT_TYPE),
        Field("listed_from", TIME),
        Field("listed_to", TIME),
    ),
)
