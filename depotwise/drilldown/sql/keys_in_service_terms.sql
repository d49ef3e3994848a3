-- uses: lookup_keys
SELECT serial AS serialNumber, product_id AS nomenclatureGuid FROM lookup_keys
