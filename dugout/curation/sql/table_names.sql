-- The seven curated tables, and the dataset that each comes from.
SELECT *
FROM (
    VALUES
        ('sports', 'sports'),
        ('leagues', 'leagues'),
        ('seasons', 'seasons'),
        ('divisions', 'divisions'),
        ('division_seasons', 'divisions'),
        ('teams', 'teams'),
        ('team_seasons', 'teams')
) AS tables(table_name, dataset)
