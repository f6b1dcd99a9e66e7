"""Sinks: the partitioned ORC play lake and its report snapshots."""
