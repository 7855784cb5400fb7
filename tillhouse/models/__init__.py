"""The Silver views and the Gold star schema, as pure functions of DataFrames."""
