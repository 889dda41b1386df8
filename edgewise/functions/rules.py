"""The fixed values that decide which edges exist and what they are called.

Each value is the default of a parameter somewhere in the library, so a team can
re-point the jobs at other databases, hosts or noise tables without code changes.
"""

from __future__ import annotations

# Databases whose objects are in lineage scope (matched after trimming blanks).
PRODUCTION_DATABASES = ("PRD_RAW", "PRD_INT", "PRD_PDT")

# Declared sources named like this are storage integrations that are never published.
INTEGRATION_EXCLUDE_PATTERN = "%_SI_STO%"

# Access-history sources must be named like this (SQL LIKE, so '_' is any character).
HISTORY_SCOPE_PATTERN = "PRD_%"

# Access-history names like any of these are quoted, event, session, visit or temp tables.
HISTORY_NOISE_PATTERNS = ('%"%', "%_EVENTS_%", "%_AVSESSIONS_%", "%_VISITS_%", "%TEMP_%")

# The object the production sync focuses on (SQL LIKE).
FOCUS_PATTERN = "REFERENTIAL_VIDEO"

# The warehouse host whose objects the catalog names.
WAREHOUSE_HOST = "wh01.eu-central.example.net"

# The host that the warehouse moves to.
NEW_WAREHOUSE_HOST = "wh02.us-east.example.net"

# The source host whose entities the purge job removes by default.
PURGE_TERM = "https://bi.example.org"

# Literals the view writes on observed edges.
OBSERVED_DOMAIN = "TABLE"
OBSERVED_STAGE_URL = "NULL"
OBSERVED_DEPENDENCY_TYPE = "BY_NAME"

# Domain rewrites of the declared branch: integrations load stages, stages load tables.
SOURCE_DOMAIN_REWRITE = ("INTEGRATION", "STAGE")
TARGET_DOMAIN_REWRITE = ("STAGE", "TABLE")

# Process types the catalog knows for lineage, and the type registered for stage loads.
STAGE_LOAD_PROCESS = "SnowflakeStageLoadProcess"
PLAIN_PROCESS = "Process"
STAGE_LOAD_SUPER_TYPES = ("DataSet", "Process")

# The type registered for storage locations.
STORAGE_PATH = "storage_path"
STORAGE_PATH_SUPER_TYPES = ("DataSet",)

# Who the sync job records as creator of the processes it adds.
SYNC_CREATOR = "service:lineage-sync"
