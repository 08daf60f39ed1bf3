"""Data marts for analysts, covering teams, leagues, calendars and club affiliations."""
