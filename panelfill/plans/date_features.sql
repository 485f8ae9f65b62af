SELECT row_id, CAST(region AS VARCHAR) || '-' || CAST(service AS VARCHAR) AS series_id,
  CAST(month(period) AS INTEGER) AS month, CAST(year(period) AS INTEGER) AS year
FROM panel
