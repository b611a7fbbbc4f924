"""DataFrame operators: readings, daily reduction, runs, wave detection, quality, increments, stored waves."""
