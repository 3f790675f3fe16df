SELECT reference,
       CASE WHEN regexp_matches(hazards, '^(.+?)\s*-\s*\{(.+?)\}')
            THEN trim(regexp_extract(hazards, '^(.+?)\s*-\s*\{(.+?)\}', 1)) ELSE hazards END AS substance,
       CASE WHEN regexp_matches(hazards, '^(.+?)\s*-\s*\{(.+?)\}')
            THEN trim(regexp_extract(hazards, '^(.+?)\s*-\s*\{(.+?)\}', 2)) END AS hazard_category
FROM rasff_current WHERE hazards IS NOT NULL
