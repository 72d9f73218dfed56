SELECT value_fences.* FROM value_fences JOIN route_headers USING (heading) WHERE is_predictor AND value_count > 0
