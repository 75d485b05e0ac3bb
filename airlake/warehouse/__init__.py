"""The star schema warehouse: constraints, table storage and the change sets applied by loads."""
