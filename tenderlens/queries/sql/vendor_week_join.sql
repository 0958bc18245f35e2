-- uses: scored
SELECT object_key, vendor_name, vendor_agency_count FROM scored
