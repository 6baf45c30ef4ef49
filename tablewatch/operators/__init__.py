"""DataFrame operators: filters, profiles, trends, activity series and reports."""
