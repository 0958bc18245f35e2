-- uses: scored
SELECT object_key, vendor_name, week_start, vendor_agency_count, flag_vendor_concentration FROM scored
