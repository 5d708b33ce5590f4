SELECT model_name, split, CAST(rank AS INTEGER) AS rank, vehicle_id, y_proba FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY model_name, split ORDER BY y_proba DESC, vehicle_id) AS rank
  FROM scored_vehicles
) WHERE rank <= 20
