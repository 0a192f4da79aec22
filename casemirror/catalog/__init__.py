"""Source and target column catalogs, declared schemas, and schema drift detection."""
