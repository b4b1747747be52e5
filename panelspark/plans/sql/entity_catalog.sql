SELECT entity_id, iso3, name, region, tier, is_sovereign FROM catalog
