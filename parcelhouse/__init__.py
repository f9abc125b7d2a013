"""A PySpark data warehouse for a parcel carrier that builds detail and summary tables from CDC feeds."""
