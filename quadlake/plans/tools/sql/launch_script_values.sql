SELECT page_id, course_id, found[1] AS scid, found[2] AS xsrf_token,
       (scid <> '' AND xsrf_token <> '') IS TRUE AS ready
FROM (SELECT *, [[string_split(line, '"')[-2]
                  FOR line IN string_split(html, chr(10))
                  IF line LIKE '%' || name || '%"%"%'][1]
                 FOR name IN ['scid', 'X-XSRF-TOKEN']] AS found
      FROM launch_pages
      WHERE step = 'session')
