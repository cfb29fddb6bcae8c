-- Length, totals and mean of each latest curve.
WITH points AS {{explode_engagement}}
SELECT * FROM {{totals_of_points}}
