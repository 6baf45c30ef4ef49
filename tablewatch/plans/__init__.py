"""Jobs that compose the operators: registry upkeep, the day and rule monitors, extracts."""
