"""Customer and transaction logic that transforms DataFrames into DataFrames or stored tables."""
