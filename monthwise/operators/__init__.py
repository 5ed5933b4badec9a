"""DataFrame -> DataFrame building blocks: member counts, series operators, STL, skew handling."""
