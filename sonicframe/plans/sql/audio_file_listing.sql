-- Files ending in .mp3 or .wav (case-sensitive) with size and modification time.
SELECT path, substr(path, 25) AS relative_path, regexp_extract(path, '[^/]*$') AS file,
       CASE WHEN suffix(path, '.mp3') THEN 'mp3' ELSE 'wav' END AS extension,
       length, modificationTime AS modification_time
FROM audio_files
WHERE suffix(path, '.mp3') OR suffix(path, '.wav')
