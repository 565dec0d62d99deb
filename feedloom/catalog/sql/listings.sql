-- One row per variant of each fetch, and one for a fetch without variants.
-- uses: fetches
SELECT *, v.id AS variant_id FROM (SELECT *, unnest(if(len(variants) > 0, variants, [NULL])) AS v FROM fetches)
