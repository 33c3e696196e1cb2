"""Jobs built from the operators: Silver, cleaning, assembly, inventory, analysis."""
