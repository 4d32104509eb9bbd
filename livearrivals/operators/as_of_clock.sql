-- Each tick's London local time and HH:MM:SS text.
SELECT tick_id, as_of,
       timezone('Europe/London', as_of) AS as_of_local,
       strftime(timezone('Europe/London', as_of), '%H:%M:%S') AS as_of_text
FROM clock_ticks
