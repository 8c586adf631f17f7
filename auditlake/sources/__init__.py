"""Source tables of the tracker and the three warehouse target tables."""

from auditlake.sources.tracker import SOURCE_SCHEMAS, TrackerSource, read_source
from auditlake.sources.targets import TARGET_SCHEMAS, TargetStore

__all__ = ["SOURCE_SCHEMAS", "TARGET_SCHEMAS", "TargetStore", "TrackerSource", "read_source"]
