-- uses: media_course_links
SELECT * FROM media_course_links
