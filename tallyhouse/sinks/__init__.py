"""Writers: replaced warehouse tables, file exports and JDBC publication."""
