-- uses: scored_literally
SELECT object_key, vendor_name, vendor_agency_count FROM scored_literally
