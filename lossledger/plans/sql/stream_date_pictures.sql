-- uses: date_pictures
FROM date_pictures
