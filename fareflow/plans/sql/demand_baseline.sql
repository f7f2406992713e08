-- uses: loaded_trips cleaned_trips demand_scores
SELECT * FROM demand_base
