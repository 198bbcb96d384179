-- The last day of each week, null unless it is a real date in one of the two formats.
SELECT week, try_strptime(trim(week_end), ['%Y-%m-%d', '%m/%d/%Y'])::DATE AS week_end FROM week_calendar
