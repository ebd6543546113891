"""Features and reports. Every function takes DataFrames and returns a DataFrame; ``plans`` handles I/O."""
