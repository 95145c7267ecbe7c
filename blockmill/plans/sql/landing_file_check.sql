WITH {{files}}
SELECT file_path, write_id, run_id, problem AS reason FROM files WHERE problem IS NOT NULL
